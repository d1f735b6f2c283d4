import re
from pathlib import Path

from offspan.llm import jobs
from offspan.llm.corpus import read_documents, read_labels
from offspan.llm.vocabulary import resolve_tokenizer_path
from tests.llm.corpora import assert_rows


def test_readme_examples_run(spark, awkward_docs, out):
    namespace = {
        "spark": spark,
        "docs": read_documents(spark, awkward_docs.path),
        "labels": read_labels(spark, awkward_docs.path),
        "tokenizer_path": resolve_tokenizer_path(jobs.BYTE_TOKENIZER),
        "folder": out,
    }
    readme = Path(jobs.__file__).with_name("README.md").read_text()
    for example in re.findall(r"```python\n(.*?)```", readme, re.DOTALL):
        exec(example, namespace)
    assert all(
        namespace[name].collect()
        for name in ("licenses", "bits", "prints", "blocks", "tokens")
    )
    assert_rows(
        namespace["decoded"],
        "doc_id text",
        map(tuple, namespace["clean"].select("doc_id", "text").collect()),
    )
