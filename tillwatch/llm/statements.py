"""Reference DuckDB SQL that defines expected query results, written for clarity rather than scale."""

from importlib import resources

JACCARD_GROUPS_SQL = (
    resources.files(__package__) / "sql" / "jaccard_groups.sql"
).read_text(encoding="utf-8")
