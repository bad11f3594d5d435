"""Base class and persistence support for the package's pipeline stages."""

import json
import posixpath
from typing import Any, ClassVar, Self

from pyspark.ml.param import Param, Params
from pyspark.ml.util import MLReadable, MLReader, MLWritable, MLWriter

from tractwise.ml.vocabulary import Vocabulary
from tractwise.session import create_local_dataframe

VOCABULARIES = "vocabularies"


def param(name: str, doc: str) -> Param:
    """Declare a stage parameter. Its values must be JSON-serializable so that they can be saved."""
    return Param(Params._dummy(), name, doc)


class Stage(Params, MLReadable, MLWritable):
    """A pipeline stage configured by keyword arguments, with all state stored in its parameters.

    Tables referenced by a ``vocabularies`` parameter are saved with the stage, so it is portable.
    """

    defaults: ClassVar[dict[str, Any]] = {}

    def __init__(self, **values: Any) -> None:
        super().__init__()
        for name, value in (self.defaults | values).items():
            self.set(self.getParam(name), value)

    def __getitem__(self, name: str) -> Any:
        """Return the value of the named parameter."""
        return self.getOrDefault(name)

    def with_params(self, **values: Any) -> Self:
        """Return a copy with the given parameters overridden."""
        return self.copy({self.getParam(name): value for name, value in values.items()})

    def write(self) -> MLWriter:
        return _StageWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _StageReader(cls)


def settings_of(value: Any) -> Any:
    """Return the class name and parameters of any ``pyspark.ml`` stage, including nested stages."""
    if isinstance(value, Params):
        params = {p.name: settings_of(v) for p, v in value.extractParamMap().items()}
        return [type(value).__name__, params]
    return list(map(settings_of, value)) if isinstance(value, list | tuple) else value


class _StageWriter(MLWriter):
    """Replaces MLlib's default writer, which starts a Python worker per core to write one line."""

    def __init__(self, stage: Stage) -> None:
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        spark = self.sparkSession
        stage_cls = type(self.stage)
        params = {p.name: value for p, value in self.stage.extractParamMap().items()}
        for index, vocab in enumerate(params.get(VOCABULARIES) or ()):
            if vocab.table:
                vocab.entries(spark).write.parquet(_table_path(path, index))
        line = json.dumps(
            {"class": f"{stage_cls.__module__}.{stage_cls.__name__}", "values": params}
        )
        create_local_dataframe(spark, [(line,)], "value string").write.text(
            posixpath.join(path, "metadata")
        )


class _StageReader(MLReader):
    def __init__(self, kind: type[Stage]) -> None:
        super().__init__()
        self.kind = kind

    def load(self, path: str) -> Stage:
        (line,) = self.sparkSession.read.text(posixpath.join(path, "metadata")).first()
        params = json.loads(line)["values"]
        for index, (*fields, table) in enumerate(params.get(VOCABULARIES) or ()):
            params[VOCABULARIES][index] = Vocabulary(
                *fields, table and _table_path(path, index)
            )
        return self.kind(**params)


def _table_path(stage_path: str, index: int) -> str:
    return posixpath.join(stage_path, VOCABULARIES, str(index))
