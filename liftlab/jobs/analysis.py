"""End-to-end coupon A/B test analysis, from compressed source files to published results."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from liftlab.jobs.ingest import quarantine_rows
from liftlab.operators.density import SPEND_CURVES, CurveSpec, compare_curves
from liftlab.operators.enrichment import enrich_orders
from liftlab.operators.lifecycle import lifecycle_segments, weekly_frequency
from liftlab.operators.metrics import customer_metrics
from liftlab.operators.orders import latest_orders, select_order_versions
from liftlab.operators.ttest import ALPHA, lift_verdict, segmented_ttest
from liftlab.schemas import ASSIGNMENT, ORDER, SEGMENT, string_schema
from liftlab.session import new_scratch_path, run_concurrently
from liftlab.sources.archives import UnpackedArchives
from liftlab.sources.files import (
    ARCHIVE,
    JSON,
    Source,
    SourceError,
    find_sources,
    read_archives,
)
from liftlab.sources.json_lines import (
    select_accepted_orders,
    classify_order_lines,
    rejected_lines,
)
from liftlab.sources.store import publish
from liftlab.sources.text_files import Paths, read_lines
from liftlab.sources.views import register_views

# The sources that the analysis expects, and the required columns of each.
REQUIRED_SOURCES = {
    "order": ORDER,
    "consumer": string_schema("customer_id"),
    "restaurant": string_schema("id", "price_range"),
    "ab_test_ref": ASSIGNMENT,
}

_PROBE_LINE_COUNT = 100


class StudyResult(NamedTuple):
    """The tables published by ``run_study``, and the ``relations`` it registered as SQL views."""

    relations: dict[str, DataFrame]
    rejected_lines: DataFrame
    weekly_frequency: DataFrame
    lift_verdict: DataFrame
    curves: DataFrame

    def figures(self) -> DataFrame:
        """Return the study's main results as one long-format table, for comparing runs."""
        test_keys = [SEGMENT, "metric"]
        curve_keys = [*test_keys, "is_target", "grid_index"]
        tables_to_count = {**self.relations, "rejected_lines": self.rejected_lines}
        outputs = {
            "weekly_frequency": (self.weekly_frequency, ["week"], ["freq"]),
            "lift_verdict": (self.lift_verdict, test_keys, ["t_stat", "p_value"]),
            "curves": (self.curves, curve_keys, ["x", "density"]),
            **{
                name: (df.selectExpr("double(count(*)) AS rows"), [], ["rows"])
                for name, df in tables_to_count.items()
            },
        }
        unpivoted_dfs = (
            df.unpivot(id_cols, value_cols, "figure", "value").withColumn(
                "output", F.lit(name)
            )
            for name, (df, id_cols, value_cols) in outputs.items()
        )
        combined_df = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), unpivoted_dfs
        )
        return combined_df.select("output", "week", *curve_keys, "figure", "value")


def load_source_tables(
    spark: SparkSession,
    paths: Paths,
    schemas: Mapping[str, StructType] | None = None,
    output: str | None = None,
) -> dict[str, DataFrame]:
    """Load files into tables under ``output`` and register SQL views; ``order`` is cleaned first.

    Each file is parsed only once, regardless of how many queries follow. If ``output`` is omitted,
    the tables are written to a new scratch path on shared storage.
    """
    sources, output = find_sources(spark, paths), output or new_scratch_path(
        spark, "tables"
    )

    def load_table(name: str) -> DataFrame:
        return _landed(
            name, sources[name].read(spark, (schemas or {}).get(name)), output
        )

    tables = run_concurrently(spark, load_table, sources)
    register_views(tables)
    return tables


def run_analysis(
    spark: SparkSession, paths: Paths, output: str, alpha: float = ALPHA
) -> DataFrame:
    """Analyse the coupon A/B test from the files at ``paths`` and return the published verdicts.

    The tables ``lift_verdict``, ``rejected_lines`` and ``unreadable_archives`` under ``output``
    each get a new version, which replaces that of any earlier run, complete or not.
    """
    source_files = _SourceFiles(spark, paths, output)
    tables = run_concurrently(spark, source_files.checked, REQUIRED_SOURCES)
    orders_df = latest_orders(
        tables["order"], ["items"], rescan=source_files.stores_order_lines
    )
    metrics_df = customer_metrics(
        orders_df, tables["ab_test_ref"], tables["restaurant"]
    )
    return publish(
        lift_verdict(segmented_ttest(metrics_df), alpha), f"{output}/lift_verdict"
    )


def run_study(
    spark: SparkSession,
    paths: Paths,
    output: str,
    curves: Sequence[CurveSpec] = SPEND_CURVES,
    alpha: float = ALPHA,
) -> StudyResult:
    """Like ``run_analysis``, but also publish the sources, weekly frequency and density ``curves``.

    The four sources are materialized as tables, so downstream steps do not need the raw files. They
    are registered as SQL views, along with lifecycle segments, enriched orders and customer metrics.
    """
    source_files = _SourceFiles(spark, paths, output)

    def load_table(name: str) -> DataFrame:
        return _landed(
            name,
            source_files.checked(name),
            output,
            rescan=source_files.stores_order_lines,
        )

    tables = run_concurrently(spark, load_table, REQUIRED_SOURCES)
    orders_df = select_order_versions(tables["order"])
    dimension_dfs = (tables["ab_test_ref"], tables["restaurant"])
    segments_df = publish(lifecycle_segments(orders_df), f"{output}/lifecycle_segments")
    metrics_df = publish(
        customer_metrics(orders_df, *dimension_dfs), f"{output}/customer_metrics"
    )
    relations = tables | {
        "lifecycle_segments": segments_df,
        "enriched_orders": enrich_orders(orders_df, segments_df, *dimension_dfs),
        "customer_metrics": metrics_df,
    }
    register_views(relations)
    builders = {
        "weekly_frequency": lambda: weekly_frequency(segments_df, counted=True),
        "lift_verdict": lambda: lift_verdict(segmented_ttest(metrics_df), alpha),
        "curves": lambda: compare_curves(metrics_df, curves),
    }
    published = run_concurrently(
        spark, lambda name: publish(builders[name](), f"{output}/{name}"), builders
    )
    return StudyResult(relations, source_files.rejected_lines, **published)


def _landed(name: str, df: DataFrame, output: str, rescan: bool = False) -> DataFrame:
    if name == "order":
        _require_columns(name, ORDER, df.columns)
        df = latest_orders(df, rescan=rescan).select(*ORDER.names)
    return publish(df, f"{output}/{name}")


def _require_columns(
    table: str, schema: StructType, actual_columns: Sequence[str]
) -> None:
    missing = [name for name in schema.names if name not in actual_columns]
    if missing:
        raise SourceError(f"The source {table} lacks the columns {missing}.")


class _SourceFiles:
    """Reader for the four required sources. Unreadable input is quarantined under ``output``."""

    def __init__(self, spark: SparkSession, paths: Paths, output: str) -> None:
        self.spark = spark
        self.sources = find_sources(spark, paths)
        self.output = output
        missing = [name for name in REQUIRED_SOURCES if name not in self.sources]
        if missing:
            raise SourceError(f"There are no files for the sources {missing}.")
        empty_lines_df = spark.range(0).selectExpr("'' AS file_name", "'' AS raw_line")
        self.rejected_lines = rejected_lines(classify_order_lines(empty_lines_df))

    @property
    def stores_order_lines(self) -> bool:
        """Whether validated orders are materialized, so rescanning them does not reparse files."""
        return self.sources["order"].format == JSON

    def checked(self, name: str) -> DataFrame:
        """Read a source, raising ``SourceError`` if a required column is missing."""
        source = self.sources[name]
        if source.format == ARCHIVE:
            return self._archived(source)
        if name == "order" and self.stores_order_lines:
            return self._accepted_orders(source)
        # Keep all columns: restaurant rows that differ in any of them are separate listings.
        df = source.read(self.spark)
        _require_columns(name, REQUIRED_SOURCES[name], df.columns)
        return df

    def _archived(self, source: Source) -> DataFrame:
        schema = REQUIRED_SOURCES[source.table]
        unpacked = UnpackedArchives.of(
            read_archives(self.spark, source.paths, **source.options)
        )
        quarantine_path = f"{self.output}/unreadable_archives/{source.table}"
        quarantine_rows(unpacked.damaged, "Unreadable archives", quarantine_path)
        _require_columns(source.table, schema, unpacked.columns() or schema.names)
        typed_cols = (F.col(field.name).try_cast(field.dataType) for field in schema)
        return unpacked.rows(schema.names).select(*typed_cols)

    def _accepted_orders(self, source: Source) -> DataFrame:
        self._require_fields(source)
        lines_df = classify_order_lines(
            read_lines(self.spark, source.paths, **source.options)
        )
        published_df = publish(lines_df, f"{self.output}/order_lines")
        quarantine_path = f"{self.output}/rejected_lines"
        self.rejected_lines = quarantine_rows(
            rejected_lines(published_df), "Order lines", quarantine_path
        )
        return select_accepted_orders(published_df)

    def _require_fields(self, source: Source) -> None:
        """Fail if a field is missing from every line, which an explicit schema would mask as nulls.

        The first lines usually contain every field, so a full scan runs only when they do not.
        """
        lines_df = self.spark.read.options(**source.options).text(source.paths)
        field_names = F.array_intersect(F.json_object_keys("value"), F.lit(ORDER.names))
        sample_rows = lines_df.select(field_names).take(_PROBE_LINE_COUNT)
        seen_fields = {
            name for (line_fields,) in sample_rows for name in line_fields or ()
        }
        if sample_rows and len(seen_fields) < len(ORDER):
            distinct_fields = (
                lines_df.select(F.explode(field_names)).distinct().collect()
            )
            _require_columns(source.table, ORDER, [name for (name,) in distinct_fields])
