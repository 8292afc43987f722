"""Paginated results per filter for the explorer tab."""

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stoplake.dashboard.filters import FilterSet, matching_rows
from stoplake.functions.constants import literal_array
from stoplake.functions.quoting import identifier
from stoplake.functions.text import to_plain_string
from stoplake.operators.paging import paginate


def explorer_pages(
    stops: DataFrame, filters: FilterSet, id_ranges: DataFrame | None = None
) -> DataFrame:
    """Return each filter's requested page in ``id`` order. ``cells`` holds its display columns as strings."""
    filter_ids_by_columns = defaultdict(list)
    for state in filters.states:
        if columns := state.columns_in(stops.columns):
            filter_ids_by_columns[tuple(columns)].append(state.filter_id)

    page_requests = {state.filter_id: state.page for state in filters.states}
    pages_df = paginate(
        matching_rows(stops, filters),
        "filter_id",
        "id",
        page_requests,
        key_ranges=id_ranges,
    )
    string_exprs = {
        field.name: to_plain_string(pages_df[identifier(field.name)], field.dataType)
        for field in stops.schema
    }
    when_exprs = [
        F.when(
            pages_df["filter_id"].isin(filter_ids),
            F.array(*(string_exprs[name] for name in columns)),
        )
        for columns, filter_ids in filter_ids_by_columns.items()
    ]
    cells = F.coalesce(*when_exprs, literal_array([]))
    return pages_df.select(
        "filter_id",
        "row_no",
        "id",
        "page",
        "total_pages",
        "total_rows",
        cells.alias("cells"),
    )
