"""Feature stages, regressors and hyperparameter search.

Every trainable stage is a ``pyspark.ml`` estimator and model pair, so it composes with MLlib in a
``Pipeline`` and can be saved and loaded.
"""
