"""Models trained on warehouse data: segmentation, forecasting, risk scoring and recommendations."""
