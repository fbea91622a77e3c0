import duckdb

TABLES = ["topic_log", "agent_events", "spool_files", "log_appends", "group_commits", "topic_registry",
          "endpoint_registry"]


def norm(v):
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, float):
        return round(v, 6)
    if hasattr(v, "timestamp"):
        return int(round(v.timestamp() * 1e6))
    if isinstance(v, dict):
        return tuple(sorted((k, x) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def bag(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def duck(base):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{base}/{t}.parquet'")
    return con
