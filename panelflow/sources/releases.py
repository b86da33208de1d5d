"""Published accounts that readers see whole.

A release is the six sheets of one run, written to a table of its own. It exists once the published list names
it; until then readers see the releases before it, and afterwards those stay readable. A writer that stops in
between leaves a table that nothing names.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from panelflow.sources.results import RESULT_SCHEMA
from panelflow.sources.versions import Versions

_ENTRY = "request_id long, _pair string, _asked double"
_COLUMNS = ["request_id", "release", "current", *RESULT_SCHEMA.names]


class Releases:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.versions = Versions(spark, f"{root}/releases")

    def _entries(self) -> list[dict]:
        return self.versions.latest().get("releases", [])

    def request_ids(self) -> set[int]:
        """Requests that have a release."""
        return {entry["request_id"] for entry in self._entries()}

    def write(self, request: Row, sheets: DataFrame) -> dict:
        """Write ``sheets`` as the answer to ``request`` (request_id, year, version, requested_at), not yet published."""
        table = f"{self.root}/releases/{request['request_id']}-{uuid.uuid4().hex[:8]}"
        sheets.withColumn("request_id", F.lit(request["request_id"]).cast("long")).coalesce(1).write.parquet(table)
        asked = request["requested_at"].astimezone(timezone.utc).isoformat()
        return {"request_id": request["request_id"], "version": request["version"], "year": request["year"], "asked": asked, "table": table}

    def publish(self, written: dict) -> None:
        """Make a written answer a release."""
        self.versions.publish({"releases": [*self._entries(), written]})

    def read(self) -> DataFrame:
        """All releases: request_id, release (from 1 per year and version, by time of the request), current (the
        latest of its year and version), version, year, sheet, ord, region, value."""
        entries = self._entries()
        if not entries:
            empty = self.spark.createDataFrame([], RESULT_SCHEMA)
            return empty.select(F.lit(0).cast("long").alias("request_id"), F.lit(0).alias("release"), F.lit(True).alias("current"), "*")
        listed = self.spark.createDataFrame(
            [(e["request_id"], f"{e['year']} {e['version']}", datetime.fromisoformat(e["asked"]).timestamp()) for e in entries], _ENTRY)
        pair = Window.partitionBy("_pair")
        number = F.row_number().over(pair.orderBy("_asked", "request_id"))
        listed = listed.select("request_id", number.alias("release"), (number == F.count(F.lit(1)).over(pair)).alias("current"))
        schema = RESULT_SCHEMA.simpleString()[7:-1].replace(":", " ") + ", request_id long"
        rows = self.spark.read.schema(schema).parquet(*[e["table"] for e in entries])
        return rows.join(F.broadcast(listed), "request_id").select(*_COLUMNS)
