"""Test the command-line interface for corpus queries."""

import pandas as pd

from tillhouse.llm.__main__ import main


def test_writes_query_result_as_parquet(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "sys.argv", ["llm", "toxicity_grades", small_dir, str(tmp_path / "out")]
    )
    main()
    result = pd.read_parquet(tmp_path / "out")
    assert sorted(result.doc_id) == sorted(
        pd.read_parquet(f"{small_dir}/documents.parquet").doc_id
    )
    assert 0 < result.toxic.mean() < 0.3 and (result.toxic == (result.grade > 0)).all()
