"""Read and write any number of panels in one job as semicolon-delimited CSV, with one column per series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    format_string,
    get,
    length,
    lit,
    nullif,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    repeat,
    row_number,
    size,
    sort_array,
    struct,
    substr,
    transform,
    translate,
    when,
)

from tidemill.functions.times import time_text
from tidemill.operators.ordered import SLICE, order_groups
from tidemill.operators.relational import lookup_join, union_all
from tidemill.operators.series.points import BY_SERIES, SERIES
from tidemill.storage import materialize

_TIME, _SEPARATOR_LINE = "Time", "sep=;"


def export_panels(
    points_df: DataFrame,
    series_df: DataFrame,
    folder: str,
    time_format: str | None = None,
    separator_line: bool = False,
) -> None:
    """Export each ``panel`` in ``series_df`` as CSV, with one row per timestamp.

    Each series with data points becomes a column named after its ``title``. Columns are ordered by series ID, and
    missing values are written as ``null``. Files are written to ``files/panel_id=N``, and the ``panels`` table maps IDs
    to panels. Large panels are split by time into multiple files, each with a header. If ``separator_line`` is set,
    each file starts with a ``sep=;`` delimiter hint for spreadsheets.
    """
    points_df = materialize(points_df)
    nonempty_series_df = series_df.join(points_df.select(SERIES).distinct(), SERIES)
    # A panel's series form the columns of one CSV row, so each window partition fits in a single task.
    panel_window = Window.partitionBy("panel")
    layout_cols = {
        "panel_id": F.min(SERIES).over(panel_window),
        "position": row_number().over(panel_window.orderBy(SERIES)),
    }
    layout_df = materialize(
        nonempty_series_df.withColumns(
            {**layout_cols, "width": count("*").over(panel_window).cast("int")}
        )
    )
    titles = sort_array(
        collect_list(struct("position", _quote_field(col("title")).alias("text")))
    )["text"]
    header = concat_ws(
        "\n",
        when(lit(separator_line), _SEPARATOR_LINE),
        concat_ws(";", lit(_TIME), titles),
    )
    headers_df = layout_df.groupBy("panel_id", "panel").agg(header.alias("line"))

    cells_df = lookup_join(
        points_df, layout_df.drop("panel", "title"), BY_SERIES
    ).groupBy("panel_id", "width", "ts")
    cells_df = cells_df.agg(
        sort_array(collect_list(struct("position", "value"))).alias("cells")
    )
    rows_df = order_groups(cells_df, ["panel_id"], ["ts"]).sliced.withColumnRenamed(
        SLICE, "part"
    )
    partition_cols = ["panel_id", "part"]
    lines_df = rows_df.select(
        *partition_cols,
        "ts",
        concat(_quote_field(time_text("ts", time_format)), _format_cells()).alias(
            "line"
        ),
    )
    file_headers_df = (
        rows_df.select(*partition_cols)
        .distinct()
        .join(headers_df.drop("panel"), "panel_id")
    )
    sorted_df = (
        union_all([file_headers_df, lines_df])
        .repartition(*partition_cols)
        .sortWithinPartitions(*partition_cols, "ts")
    )
    sorted_df.drop("ts").write.partitionBy(*partition_cols).text(f"{folder}/files")
    headers_df.drop("line").write.parquet(f"{folder}/panels")


def read_panels(spark: SparkSession, folder: str) -> DataFrame:
    """Read an export as one row per cell, with ``panel``, ``time_text``, ``position``, ``series`` and ``value``."""
    lines_df = spark.read.schema("value string, panel_id long, part int").text(
        f"{folder}/files", lineSep="\n"
    )
    fields = regexp_extract_all(
        concat("value", lit(";")), lit('((?:"[^"]*+")++|[^;]*+);')
    )
    lines_df = lines_df.filter(col("value") != _SEPARATOR_LINE)
    lines_df = lines_df.select(
        "panel_id", transform(fields, _unquote_field).alias("fields")
    )
    time_field = col("fields")[0]
    series_fields = posexplode(F.slice("fields", lit(2), size("fields")))
    titles_df = (
        lines_df.filter(time_field == _TIME)
        .distinct()
        .select("panel_id", series_fields.alias("column", "series"))
    )
    cells_df = lines_df.filter(time_field != _TIME).select(
        "panel_id", time_field.alias("time_text"), series_fields.alias("column", "text")
    )
    joined_df = lookup_join(
        cells_df,
        titles_df.join(spark.read.parquet(f"{folder}/panels"), "panel_id"),
        ["panel_id", "column"],
    )
    value = nullif("text", lit("null")).cast("double").alias("value")
    return joined_df.select(
        "panel", "time_text", (col("column") + 1).alias("position"), "series", value
    )


def _format_cells() -> Column:
    """Format a row's sorted ``cells`` as semicolon-prefixed values, padding missing positions with ``null``."""

    def build_null_padding(position: Column, index: Column) -> Column:
        previous_position = coalesce(get("cells", index - 1)["position"], lit(0))
        return repeat(lit(";null"), position - 1 - previous_position)

    def format_cell(cell: Column, index: Column) -> Column:
        value = coalesce(cell["value"].cast("string"), lit("null"))
        return concat(build_null_padding(cell["position"], index), lit(";"), value)

    return concat(
        array_join(transform("cells", format_cell), ""),
        build_null_padding(col("width") + 1, size("cells")),
    )


def _quote_field(field: Column) -> Column:
    """Replace newlines with spaces, then quote and escape the CSV field if needed."""
    field = translate(field, "\n", " ")
    return when(
        field.rlike('[;"\r]'), format_string('"%s"', regexp_replace(field, '"', '""'))
    ).otherwise(field)


def _unquote_field(field: Column) -> Column:
    unquoted = regexp_replace(substr(field, lit(2), length(field) - 2), '""', '"')
    return when(field.startswith('"'), unquoted).otherwise(field)
