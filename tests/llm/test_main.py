import pytest
from pyspark.errors import AnalysisException

from tapwatch.llm.__main__ import main
from tests.compare import values
from tests.llm.builders import documents


def test_job_writes_output_and_fails_if_it_already_exists(spark, tmp_path, out):
    documents(spark, [(1, "Under the MIT License."), (2, None)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    arguments = ["license-report", str(tmp_path), "--out", out]
    main(arguments, spark)
    assert values(spark.read.parquet(out), "doc_id", "labels") == [(1, "mit"), (2, "")]
    with pytest.raises(AnalysisException, match="already exists"):
        main(arguments, spark)
