from marquee.llm import cli
from marquee.llm.__main__ import QUERIES
from tests.llm.support import make_corpus


def test_writes_result_to_table_named_after_query(
    spark, tmp_path, outputs, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    make_corpus(spark, [(1, "the cat")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    arguments = ["token_counts", "--data", str(tmp_path), "--output", outputs.folder]
    cli.main({query.__name__: query for query in QUERIES}, arguments)
    assert outputs.table("token_counts").read().collect() == [(1, 2, 2, 0)]
