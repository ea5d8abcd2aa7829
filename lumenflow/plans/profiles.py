"""Profile document jobs: ordered changes, multi-get, schema evolution, checks and snapshots.

Tables: ``profile_docs`` (the current snapshot, one row per ``doc_id``) and
``profile_changes`` (ordered by ``seq``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenflow.functions import validate
from lumenflow.operators import changes, relational
from lumenflow.operators.search_index import SearchIndex
from lumenflow.sources import files
from lumenflow.sources.paths import fresh_dir
from lumenflow.sources.tables import read_table


def docs(spark, data_dir):
    return read_table(spark, data_dir, "profile_docs")


def change_log(spark, data_dir):
    return read_table(spark, data_dir, "profile_changes")


def apply_profile_changes_with_snapshot(spark: SparkSession, data_dir: str) -> tuple[DataFrame, str]:
    """Apply the change log; write the new snapshot to a new folder; return (outcomes, folder)."""
    outcomes, snapshot = changes.apply_changes(docs(spark, data_dir), change_log(spark, data_dir))
    out = fresh_dir(spark, "profile_snapshot")
    files.write_snapshot(snapshot, out)
    return outcomes, out


def apply_profile_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One outcome per change; the new snapshot is written to a new folder alongside."""
    outcomes, _ = apply_profile_changes_with_snapshot(spark, data_dir)
    return outcomes


def apply_profile_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change log read as a stream, batch by batch; return the final snapshot."""
    from lumenflow.sources.tables import table_path
    from lumenflow.streaming import jobs
    root = fresh_dir(spark, "profile_feed")
    initial = f"{root}/initial"
    docs(spark, data_dir).withColumn("deleted", F.lit(False)).write.parquet(initial)
    feed = jobs.table_stream(spark, table_path(data_dir, "profile_changes"))
    jobs.apply_change_feed(feed, initial, root, f"{root}/checkpoint", changes.apply_changes)
    return jobs.current_snapshot(spark, root, initial).filter("not deleted").drop("deleted")


def profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state of each profile and when it was in force, written as a table; see ``changes.documents_as_of``."""
    out = fresh_dir(spark, "profile_history")
    files.write_snapshot(changes.document_history(docs(spark, data_dir), change_log(spark, data_dir)), out)
    return files.read_snapshot(spark, out)


def profile_multi_get(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per requested id (the distinct ids of the change log), found or not."""
    wanted = change_log(spark, data_dir).select("doc_id").distinct()
    found = docs(spark, data_dir).select("doc_id", "version", "username", "age", "email",
                                         F.lit(True).alias("found"))
    return wanted.join(found, "doc_id", "left").select(
        "doc_id", F.coalesce("found", F.lit(False)).alias("found"), "version", "username", "age", "email")


PROFILE_MULTI_GET_SQL = """
SELECT w.doc_id, d.doc_id IS NOT NULL AS found, d.version, d.username, d.age, d.email
FROM (SELECT DISTINCT doc_id FROM profile_changes) w LEFT JOIN profile_docs d USING (doc_id)
"""


def store_profiles(spark: SparkSession, data_dir: str) -> str:
    """Copy the profile table into a new stored catalog table; return its name."""
    location = fresh_dir(spark, "profile_table")
    docs(spark, data_dir).write.parquet(location)
    name = "profiles_" + location.rsplit("/", 1)[-1]
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{location}'")
    return name


def add_profile_fields(spark: SparkSession, table: str) -> None:
    """Widen the stored table with phone and tags; existing files are not rewritten."""
    spark.sql(f"ALTER TABLE {table} ADD COLUMNS (phone STRING, tags ARRAY<STRING>)")


def profile_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored profiles read through the widened schema: old rows have null phone and tags."""
    table = store_profiles(spark, data_dir)
    add_profile_fields(spark, table)
    return spark.table(table)


PROFILE_SCHEMA_EVOLUTION_SQL = """
SELECT *, CAST(NULL AS VARCHAR) AS phone, CAST(NULL AS VARCHAR[]) AS tags FROM profile_docs
"""


PROFILE_RULES = ("doc_id_not_null", "username_not_null", "username_size", "age_min", "username_case")


def profile_rules():
    u, a = F.col("username"), F.col("age")
    return [("doc_id_not_null", F.col("doc_id").isNotNull(), F.lit(None)),
            ("username_not_null", u.isNotNull(), F.lit(None)),
            ("username_size", F.char_length(u).between(6, 12), u),
            ("age_min", a >= 0, a),
            ("username_case", u == F.lower(u), u)]


def profile_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per broken rule per profile, found in one scan of the snapshot."""
    return validate.violations(docs(spark, data_dir), "doc_id", profile_rules())


def profile_violation_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate.rule_totals(profile_constraint_violations(spark, data_dir), PROFILE_RULES)


PROFILE_CONSTRAINT_VIOLATIONS_SQL = """
SELECT doc_id, 'doc_id_not_null' AS rule, NULL AS value FROM profile_docs WHERE doc_id IS NULL
UNION ALL SELECT doc_id, 'username_not_null', NULL FROM profile_docs WHERE username IS NULL
UNION ALL SELECT doc_id, 'username_size', username FROM profile_docs WHERE length(username) NOT BETWEEN 6 AND 12
UNION ALL SELECT doc_id, 'age_min', CAST(age AS VARCHAR) FROM profile_docs WHERE age < 0
UNION ALL SELECT doc_id, 'username_case', username FROM profile_docs WHERE username <> lower(username)
"""


def profile_snapshot_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the profiles to a new typed snapshot folder and read them back."""
    out = fresh_dir(spark, "profile_roundtrip")
    files.write_snapshot(docs(spark, data_dir), out)
    return files.read_snapshot(spark, out)


PROFILE_SNAPSHOT_ROUNDTRIP_SQL = "SELECT * FROM profile_docs"


def recent_changes_filter(spark: SparkSession, data_dir: str, anchor: str = "2024-06-05T00:00:00Z",
                          shift: str = "-1 day", round_to: str = "day") -> DataFrame:
    recent = relational.relative_range(change_log(spark, data_dir), "changed_at", anchor, shift, round_to)
    return recent.select("seq", "doc_id", "op", "changed_at")


RECENT_CHANGES_FILTER_SQL = """
SELECT seq, doc_id, op, changed_at FROM profile_changes
WHERE changed_at >= TIMESTAMPTZ '2024-06-04 00:00:00+00' AND changed_at < TIMESTAMPTZ '2024-06-05 00:00:00+00'
"""


def expand_range(spark: SparkSession, data_dir: str, upper: int = 5) -> DataFrame:
    """One row per document and whole number from its version up to ``upper``."""
    versions = read_table(spark, data_dir, "profile_docs").select("doc_id", "version")
    return relational.expand_range(versions, "version", upper, "n")


EXPAND_RANGE_SQL = """
SELECT doc_id, version, unnest(generate_series(version, CAST(5 AS BIGINT))) AS n FROM profile_docs
"""


def profile_index(spark: SparkSession, data_dir: str, batches: int = 3):
    """A search index of the profiles' hobbies, brought up to date with the change log in ``batches`` runs of ``seq``."""
    index = SearchIndex(spark, fresh_dir(spark, "profile_index"), docs(spark, data_dir), F.array_join("hobbies", "\n"))
    log = change_log(spark, data_dir)
    first, last = log.agg(F.min("seq"), F.max("seq")).first()
    if first is not None:
        step = (last - first) // batches + 1
        for n in range(batches):
            index.apply(n + 1, log.filter(F.col("seq").between(first + n * step, first + (n + 1) * step - 1)))
    return index


def profile_index_search(spark: SparkSession, data_dir: str, query: str = "chess reading") -> DataFrame:
    """Profiles with a hobby of the query, scored from the stored index."""
    return profile_index(spark, data_dir).match(query)
