"""End-to-end warehouse build."""

from cartloom.layers.marts import build_marts
from cartloom.layers.raw import LoadResult, RawLayer
from cartloom.layers.staging import build_staging
from cartloom.sources.csv_records import CsvSource
from cartloom.sources.warehouse import Warehouse


def build_warehouse(
    warehouse: Warehouse,
    source: CsvSource,
    load_id: str | None = None,
    strict: bool = False,
) -> LoadResult:
    """Load CSV files with ``RawLayer.load``, then rebuild the staging tables and the marts."""
    result = RawLayer(warehouse).load(source, load_id=load_id, strict=strict)
    build_staging(warehouse)
    build_marts(warehouse)
    return result
