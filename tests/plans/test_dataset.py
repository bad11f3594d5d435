from tractwise.plans import dataset as datasets
from tractwise.plans.dataset import Dataset


def test_checksum_and_fold_boundaries_are_cached(spark, odd_dir, monkeypatch):
    with Dataset.read(spark, odd_dir) as dataset:
        identity, _, _ = dataset.identity(5), dataset.raw_folds(5), dataset.raw_folds(2)
        monkeypatch.setattr(datasets, "checksum", None)
        monkeypatch.setattr(datasets, "with_folds", None)
        assert dataset.identity(5) == identity != dataset.identity(2)
        assert [
            dataset.raw_folds(k).select("fold").distinct().count() for k in (5, 2)
        ] == [5, 2]
