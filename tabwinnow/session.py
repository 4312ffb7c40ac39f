"""SparkSession helpers and default job configuration."""

import re
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager, suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# With dozens of columns, whole-stage codegen can produce a method too large to JIT-compile, which runs
# several times slower. Matching the JVM's huge method limit makes Spark fall back to smaller methods.
CODEGEN_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}


def build_session(name: str = "tabwinnow", **settings: str) -> SparkSession:
    """Get or create a SparkSession. The launcher configures the master and resources."""
    builder = SparkSession.builder.appName(name)
    # Let Spark clean up its own checkpoint files once they are no longer referenced.
    builder = builder.config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    return builder.config(map=settings).getOrCreate()


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def with_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> AbstractContextManager:
    """Like :func:`overriding`, but apply only the settings that are not already set on the session."""
    return overriding(
        spark,
        {
            name: value
            for name, value in settings.items()
            if spark.conf.get(name, None) is None
        },
    )


def get_size_setting(spark: SparkSession, name: str) -> int:
    """Return a size setting, such as ``128m``, in bytes."""
    number, unit = re.match(
        r"(\d+)([kmgtp]?)", spark.conf.get(name).strip().lower()
    ).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def read_with_settings(
    spark: SparkSession,
    settings: Mapping[str, str],
    read_fn: Callable[[SparkSession], DataFrame],
) -> DataFrame:
    """Return a DataFrame whose files are always read with ``settings``, without changing the session config.

    A stream rereads the config of the session that created its source on every micro-batch, so :func:`overriding`
    would expire too early. Instead, the source is created in an isolated session and shared via a global temp view.
    """
    isolated_session = spark.newSession()
    for name, value in {
        **spark.conf.getAll,
        **settings,
    }.items() - isolated_session.conf.getAll.items():
        # A builder can leave application-level settings on a running session, where they have no effect.
        with suppress(AnalysisException):
            isolated_session.conf.set(name, value)
    view_name = f"tabwinnow_{uuid.uuid4().hex}"
    read_fn(isolated_session).createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
