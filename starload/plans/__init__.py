"""Load plans: jobs for warehouse setup, staging and loading."""
