"""Full refresh of the published tables, star-schema publishing and exports.

A refresh parses the current records once (checkpointed) and derives all eight
tables from them. Each run writes into its own version folder; only after
every table, export, reject list and audit is written does it append a
pointer naming that version, so readers see either the old or the new set,
never a mix. Tables are written in parallel tasks, never coalesced to one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake import PER_SYMBOL_DATASETS
from tickerlake.operators import audits as A
from tickerlake.operators import messages as M
from tickerlake.operators import tables as TB
from tickerlake.plans import feed_tables as FT
from tickerlake.sources import tables as T
from tickerlake.sources.versions import make_current, new_version, version_path
from tickerlake.sources.workspace import job_folder

CSV_WRITE = {
    "header": "true", "escape": '"', "quote": '"', "nullValue": "\\N", "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}
CSV_READ = {
    "header": "true", "escape": '"', "quote": '"', "nullValue": "\\N", "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "multiLine": "true",
}

STAR_TABLES = {
    "fact_quarterly_financial": ("quarterly_financials", ("symbol", "period")),
    "fact_yearly_financial": ("yearly_financials", ("symbol", "period")),
    "fact_basic_financial": ("basic_metrics", ("symbol",)),
    "dim_company_info": ("company_profiles", ("symbol",)),
    "fact_news": ("news_articles", ()),
    "fact_price": ("price_quotes", ("symbol",)),
    "dim_date": ("dim_date", ("date",)),
}


def _replace_texts(df: DataFrame, pattern: str, replacement: str) -> DataFrame:
    texts = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    return df.withColumns({c: F.regexp_replace(F.col(f"`{c}`"), pattern, replacement) for c in texts})


def write_csv(df: DataFrame, path: str) -> None:
    """CSV with a header that round-trips any text (commas, quotes, newlines, padding, NULL vs '').

    NULL is written as ``\\N``. A text that reads ``\\N`` itself gets one more backslash in front.
    """
    _replace_texts(df, r"\A(\\+N)\z", r"\\$1").write.mode("overwrite").options(**CSV_WRITE).csv(path)


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """The table that ``write_csv`` stored."""
    return _replace_texts(spark.read.schema(schema).options(**CSV_READ).csv(path), r"\A\\(\\+N)\z", "$1")


def write_json_lines(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").json(path)


def read_json_lines(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).json(path)


def refresh_market_tables(spark: SparkSession, base: str) -> DataFrame:
    """Rebuild and publish the eight market tables; returns each table's row count.

    Writes typed Parquet tables, CSV exports (news as JSON lines), record
    rejects and the foreign-key audit into a new version folder, then
    appends the pointer that makes the version current.
    """
    root = job_folder(spark, "published", base)
    version = new_version()
    out = version_path(root, version)
    current = FT.current(spark, base).checkpoint()
    tables = FT.market_tables(spark, base, current)
    counts = []
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{out}/tables/{name}")
        written = spark.read.parquet(f"{out}/tables/{name}")
        if name == "news_articles":
            write_json_lines(written, f"{out}/exports/{name}")
        else:
            write_csv(written, f"{out}/exports/{name}")
        counts.append((name, written.count()))
    rejects_in = M.restrict_to_watchlist(
        current.filter(F.col("dataset").isin(*PER_SYMBOL_DATASETS)), T.watchlist(spark, base)
    ).unionByName(current.filter(F.col("dataset") == "stock_info"))
    TB.record_rejects(rejects_in).write.mode("overwrite").parquet(f"{out}/record_rejects")
    written_tables = {n: spark.read.parquet(f"{out}/tables/{n}") for n in tables}
    A.fk_audit(FT.fk_checks(written_tables)).write.mode("overwrite").parquet(f"{out}/fk_audit")
    make_current(spark, root, version)
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def _point_table(spark: SparkSession, name: str, path: str) -> None:
    """Let catalog table ``name`` show the files in ``path``. Files that it showed before stay where they are."""
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} is a table that this job did not publish")
        if spark.table(name).schema == spark.read.parquet(path).schema:
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
            spark.catalog.refreshTable(name)
            return
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(name, path=path, source="parquet")


def star_schema_publish(spark: SparkSession, base: str, database: str = "default") -> DataFrame:
    """Publish the seven star-schema tables as catalog tables and report their columns as read back.

    All tables are written to a new version first. Only then is each catalog table pointed to its new files, so a
    failure part-way leaves the old set. Keys are recorded as table properties (not enforced); ``phone`` stays text.
    """
    out = version_path(job_folder(spark, "star", base), new_version())
    tables = FT.market_tables(spark, base, FT.current(spark, base).checkpoint())
    for star_name, (source, _) in STAR_TABLES.items():
        tables[source].write.parquet(f"{out}/{star_name}")
    rows = []
    for star_name, (_, key) in STAR_TABLES.items():
        qualified = f"`{database}`.`{star_name}`"
        _point_table(spark, qualified, f"{out}/{star_name}")
        if key:
            spark.sql(f"ALTER TABLE {qualified} SET TBLPROPERTIES ('primary_key' = '{','.join(key)}')")
        for i, field in enumerate(spark.table(qualified).schema.fields, start=1):
            rows.append((star_name, i, field.name, field.dataType.simpleString()))
    return spark.createDataFrame(rows, "table_name string, position int, column_name string, data_type string")


def csv_export_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    """Write the news table as CSV with a header and read it back with the same schema."""
    news = FT.news_articles(spark, base)
    path = f"{job_folder(spark, 'exports', base)}/news_csv"
    write_csv(news, path)
    return read_csv(spark, path, news.schema)


def json_export_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    """Write the news table as JSON lines and read it back with the same schema."""
    news = FT.news_articles(spark, base)
    path = f"{job_folder(spark, 'exports', base)}/news_json"
    write_json_lines(news, path)
    return read_json_lines(spark, path, news.schema)
