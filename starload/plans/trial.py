"""Scratch warehouses, for running a load on a folder of extracts without touching a real warehouse."""

from functools import partial

from starload import model
from starload.operators.calendar import build_date_dimension
from starload.session import run_concurrently
from starload.sources.extracts import Extracts
from starload.sources.tables import Warehouse


def create_scratch_warehouse(
    extracts: Extracts, *extract_names: str, with_calendar: bool = False
) -> Warehouse:
    """Create a scratch warehouse from the named extracts. Key checks are skipped, as the source enforces them."""
    warehouse = Warehouse.temporary(extracts.spark)
    table_data = [(model.EXTRACTS[name], extracts.read(name)) for name in extract_names]
    if with_calendar:
        table_data.append(
            (
                model.DIM_DATE,
                build_date_dimension(extracts.spark, model.FIRST_DAY, model.LAST_DAY),
            )
        )
    write_tasks = [
        partial(warehouse.table(spec).replace, df, check_keys=False)
        for spec, df in table_data
    ]
    run_concurrently(extracts.spark, write_tasks)
    return warehouse


def create_prior_warehouse(extracts: Extracts) -> Warehouse:
    """Create a scratch warehouse with the date dimension and the previous load's customer and product dimensions."""
    return create_scratch_warehouse(extracts, *model.PRIOR_EXTRACTS, with_calendar=True)
