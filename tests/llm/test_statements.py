import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fieldreach.llm import queries
from fieldreach.statements import statement
from tests.llm.support import EDGE_CASE_TEXTS
from tests.support import assert_same_tables


@pytest.fixture(scope="module")
def corpus_dir(sample_dir, tmp_path_factory):
    """Return a directory with the sample data plus edge-case texts and invalid and near-duplicate embeddings."""
    output_dir = tmp_path_factory.mktemp("corpus")
    documents = pq.read_table(f"{sample_dir}/documents.parquet")
    edge_case_rows = [
        {"doc_id": -i, "text": text}
        for i, text in enumerate(EDGE_CASE_TEXTS * 2, start=1)
    ]
    documents = pa.concat_tables(
        [documents, pa.Table.from_pylist(edge_case_rows, documents.schema)]
    )
    pq.write_table(documents, output_dir / "documents.parquet")

    vectors = pq.read_table(f"{sample_dir}/embeddings.parquet")["embedding"].to_pylist()
    near_duplicates = np.random.default_rng(0).normal(np.array(vectors[:30] * 5), 0.055)
    vectors += [
        *near_duplicates.tolist(),
        None,
        [0.0] * 64,
        [None] * 64,
        [float("nan")] * 64,
    ]
    embeddings = pa.table(
        {
            "vec_id": range(len(vectors)),
            "embedding": pa.array(vectors, pa.list_(pa.float32())),
        }
    )
    pq.write_table(embeddings, output_dir / "embeddings.parquet")
    return output_dir


@pytest.mark.parametrize(
    "query",
    [
        queries.nearest_embeddings,
        queries.embedding_duplicates,
        queries.shingle_duplicates,
    ],
)
def test_matches_sql(spark, corpus_dir, query):
    with duckdb.connect() as connection:
        for file in corpus_dir.iterdir():
            connection.read_parquet(str(file)).create_view(file.stem)
        expected = connection.sql(statement(query.__name__)).to_arrow_table()
    assert_same_tables(query(spark, str(corpus_dir)).toArrow(), expected)
