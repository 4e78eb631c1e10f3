"""An isolated catalog of views and table functions that supports parameterized queries."""

import re
from collections.abc import Callable, Mapping
from datetime import datetime
from threading import RLock
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetvitals.functions.times import as_utc
from fleetvitals.session import create_isolated_session

_SESSION_SETTINGS = {
    # Telemetry timestamps are timezone-naive, so query timestamps are too.
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.timestampType": "TIMESTAMP_NTZ",
    # Arguments are bound in the parsed plan and never interpolated into SQL text.
    "spark.sql.legacy.parameterSubstitution.constantsOnly": "true",
    "spark.sql.variable.substitute": "false",
    "spark.sql.runSQLOnFiles": "false",
}
_IDENTIFIER_CLAUSE_PATTERN = re.compile(r"\bidentifier\s*(\(|--|/\*)", re.IGNORECASE)


class TableFunction(NamedTuple):
    """A SQL table function definition. Spark inlines the query, so filters and joins can be pushed down to the scans."""

    parameters: str
    query: str


def _to_literal(value: object) -> Column:
    if isinstance(value, datetime):
        return F.expr(f"TIMESTAMP_NTZ '{as_utc(value).isoformat()}'")
    if isinstance(value, list | tuple):
        return F.array(*map(_to_literal, value))
    if isinstance(value, Column):
        raise ValueError("an argument is a value, not an expression")
    return F.lit(value)


class Catalog:
    """Views and table functions in an isolated session, so the caller's namespace and config are unaffected.

    Each view is defined by a builder function that receives this catalog. Views and functions are registered
    lazily on first reference, so a data directory only needs the tables that are queried.
    """

    def __init__(
        self,
        spark: SparkSession,
        views: Mapping[str, Callable[["Catalog"], DataFrame]],
        functions: Mapping[str, TableFunction],
    ):
        self.spark = create_isolated_session(spark, _SESSION_SETTINGS)
        self._views = dict(views)
        self._functions = dict(functions)
        self._defining = RLock()

    def _define(self, text: str) -> None:
        """Register any views and functions referenced in `text` that are not registered yet."""
        with self._defining:
            for name in dict.fromkeys(re.findall(r"\w+", text.lower())):
                if name in self._views:
                    self._views[name](self).createOrReplaceTempView(name)
                    del self._views[name]
            for name in dict.fromkeys(
                re.findall(r"(\w+)`?\s*(?:\(|--|/\*)", text.lower())
            ):
                if name in self._functions:
                    parameters, query = self._functions[name]
                    self._define(query)
                    self.spark.sql(
                        f"CREATE TEMPORARY FUNCTION {name}({parameters}) RETURNS TABLE RETURN {query}"
                    )
                    del self._functions[name]

    def __getitem__(self, name: str) -> DataFrame:
        """Return the named view as a DataFrame."""
        self._define(name)
        return self.spark.table(name)

    def add(self, name: str, source: DataFrame | Callable[[], DataFrame]) -> None:
        """Add the view `name`. `source` is a DataFrame from any session, or a factory called on first use."""

        def build_view(_: Catalog) -> DataFrame:
            df = source() if callable(source) else source
            # A union uses the session of its left side, which here is empty and is optimized away.
            null_columns = (
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in df.schema
            )
            return self.spark.range(1).select(*null_columns).limit(0).union(df)

        self._views[name.lower()] = build_view

    def query(self, text: str, /, **arguments: object) -> DataFrame:
        """Run a single query, binding each `:name` parameter to the matching keyword argument.

        Arguments may be strings, numbers, booleans, dates, UTC datetimes, None, or lists of these. They are
        always bound as literals and never interpreted as SQL. Raises ValueError for a missing or unused
        argument, an unresolved name, or a statement that is not a query.
        """
        if unused := arguments.keys() - set(re.findall(r":(\w+)", text)):
            raise ValueError(f"the query has no use for the arguments {sorted(unused)}")
        if arguments and _IDENTIFIER_CLAUSE_PATTERN.search(text):
            raise ValueError(
                "a query with arguments must not use IDENTIFIER(), which would turn them into names"
            )
        literals = {name: _to_literal(value) for name, value in arguments.items()}
        try:
            self._define(text)
            # Only queries are valid inside parentheses, which rules out DDL and DML.
            return self.spark.sql(f"({text.rstrip().removesuffix(';')}\n)", literals)
        except AnalysisException as error:
            raise ValueError(
                f"the query cannot be run: {error.getMessage() or error}"
            ) from error
