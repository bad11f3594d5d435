import re
from pathlib import Path

from tractwise.cli import main
from tractwise.llm import queries


def test_readme_example_runs(frame):
    readme = Path(queries.__file__).with_name("README.md").read_text()
    (example,) = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    # The posts, email address and exam are synthetic.
    posts = enumerate(
        ["Write to ann@example.org", "write to  Ann@example.org", "So, why blue?"]
    )
    namespace = {
        "posts": frame("id int, body string", posts),
        "exams": frame(
            "name string, question string, answer string", [("a", "Why blue", None)]
        ),
    }
    exec(example, namespace)
    assert namespace["clean"].collect() == [(0, "Write to [EMAIL]")]


def test_query_runs_from_cli(spark, corpus_dir, documents, folder):
    main(["personal_data", corpus_dir, "--save-to", folder.root], [queries])
    assert spark.read.parquet(folder.root).count() == len(documents)
