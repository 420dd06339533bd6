from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import write_edge_case_corpus


@pytest.fixture(scope="session")
def corpus_dir(tiny_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    output_dir = tmp_path_factory.mktemp("corpus")
    write_edge_case_corpus(tiny_dir, output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def empty_dir(corpus_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    output_dir = tmp_path_factory.mktemp("empty")
    for path in Path(corpus_dir).iterdir():
        pq.write_table(pq.read_schema(path).empty_table(), output_dir / path.name)
    return str(output_dir)
