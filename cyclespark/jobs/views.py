"""The six main analyses as catalog views, for dashboards and other SQL clients.

A view created from a DataFrame would stay bound to the files that existed at creation time. These
views are defined in SQL, which Spark resolves against the warehouse's tables on every query.
"""

from __future__ import annotations

from collections.abc import Sequence
from importlib import resources

from cyclespark.settings import DEFAULT_SETTINGS, Settings
from cyclespark.sources.catalog import sql_string
from cyclespark.sources.warehouse import Warehouse

# In dependency order: a view may reference only the views listed before it.
VIEWS = (
    "v_latest_indicator_values",
    "v_indicator_change",
    "v_recession_flag_current",
    "v_economic_cycle_episodes",
    "v_market_event_study",
    "v_indicator_event_study",
)


def _sql_array(codes: Sequence[str]) -> str:
    return f"CAST(array({', '.join(map(sql_string, codes))}) AS ARRAY<STRING>)"


def define_views(warehouse: Warehouse, settings: Settings = DEFAULT_SETTINGS) -> None:
    """Register the warehouse's tables in the catalog and create the views in the same namespace."""
    warehouse.declare()
    parameters = {
        "warehouse": warehouse.namespace,
        "as_of": (
            "current_date()" if settings.as_of is None else f"DATE '{settings.as_of}'"
        ),
        "regime": sql_string(settings.regime),
        "quarterly": _sql_array(settings.quarterly),
        "not_studied": _sql_array(settings.not_studied),
        "event_days": int(settings.event_days),
    }
    sql_dir = resources.files(__package__) / "view_definitions"
    for view in VIEWS:
        query = (
            (sql_dir / f"{view}.sql").read_text(encoding="utf-8").format(**parameters)
        )
        warehouse.spark.sql(
            f"CREATE OR REPLACE VIEW {warehouse.sql_name(view)} AS\n{query}"
        )
