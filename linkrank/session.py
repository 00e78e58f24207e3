"""SparkSession helpers for standalone runs and for sessions with isolated configuration."""

import contextlib
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_STANDALONE_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Clean up checkpoints that are no longer referenced by any DataFrame.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Iterative jobs wait for observed metrics from this queue, so dropped events cause delays.
    "spark.scheduler.listenerbus.eventqueue.shared.capacity": "200000",
    # Iterative jobs build many query plans, so reduce planning and codegen overhead.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
}


def build_session(
    app_name: str = "linkrank", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session or create one. Set master and memory via ``spark-submit``."""
    active_session = SparkSession.getActiveSession()
    if active_session is not None:
        return active_session
    builder = SparkSession.builder.appName(app_name)
    return builder.config(
        map={**_STANDALONE_SETTINGS, **(settings or {})}
    ).getOrCreate()


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Return a new session with the config of ``spark`` plus ``overrides``.

    The original session is not modified.
    """
    new_session = spark.newSession()
    initial_conf = new_session.conf.getAll
    for key, value in {**spark.conf.getAll, **overrides}.items():
        if initial_conf.get(key) != value:
            # A later builder call can leave application-level configs in a session. They have no
            # effect there, so skip any that Spark rejects.
            with contextlib.suppress(AnalysisException):
                new_session.conf.set(key, value)
    return new_session


def bind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Return ``df`` bound to ``spark``, so that it is planned with that session's config."""
    if df.sparkSession is spark:
        return df
    # A join uses the session of its left side, and the optimizer eliminates the empty relation.
    return empty_frame(spark, StructType()).join(df, F.lit(False), "right")


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name)
        for field in _to_struct_type(schema)
    ]
    return spark.range(0).select(*null_columns).filter(F.lit(False))


def literal_frame(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from rows of scalars without starting Python workers."""
    if not rows:
        return empty_frame(spark, schema)
    row_type = _to_struct_type(schema)
    structs = [F.struct(*map(F.lit, row)).cast(row_type) for row in rows]
    return spark.range(0, 1, 1, 1).select(F.inline(F.array(*structs)))


def _to_struct_type(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema
