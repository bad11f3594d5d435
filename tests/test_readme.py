import re
from pathlib import Path


def test_readme_example_runs(spark):
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    (example,) = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    flats_df = spark.range(300).selectExpr(
        "id",
        "30 + id % 97 AS area",
        "nullif(id % 5, 0) AS rooms",
        "if(id % 3 = 0, 'gas', 'oil') AS heating",
        "2000 * (id % 97) + 100 * (id % 7) AS label",
    )
    namespace = {"flats": flats_df}
    exec(example, namespace)
    assert namespace["errors"].first().rmse < 300
