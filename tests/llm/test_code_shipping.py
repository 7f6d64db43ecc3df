"""Text jobs run on workers that don't have the package installed."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

JOB = """
import sys
sys.path.insert(0, sys.argv[1])
from pyspark.sql import SparkSession
from wagelake.llm import queries
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config(
    "spark.sql.warehouse.dir", sys.argv[2] + "/warehouse").getOrCreate()
spark.range(9).selectExpr("id AS doc_id", "concat('a b c d ', id) AS text").write.parquet(sys.argv[2] + "/documents.parquet")
print("rows", queries.near_duplicate_documents(spark, sys.argv[2]).count())
"""


def test_job_started_from_another_folder(tmp_path):
    repository = Path(__file__).resolve().parents[2]
    free = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", JOB, str(repository), str(tmp_path)], cwd=tmp_path, env=free,
                          capture_output=True, text=True, timeout=300)
    assert "rows 9" in done.stdout, done.stderr[-3000:]
