"""An in-memory test database using the embedded Derby that ships with PySpark."""

import uuid

from placefeed.sinks.jdbc_table import DatabaseConfig


def embedded_database(spark, tmp_path):
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    return DatabaseConfig(url, "org.apache.derby.jdbc.EmbeddedDriver", connections=3)
