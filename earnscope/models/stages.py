"""Shared parameter and persistence support for this library's ``pyspark.ml`` pipeline stages."""

from typing import Any, ClassVar, Self

from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable


def param(name: str, doc: str) -> Param:
    """Declare a ``Param`` in the class body of a stage."""
    return Param(Params._dummy(), name, doc)


class JsonPersistableStage(Params, DefaultParamsReadable, DefaultParamsWritable):
    """A pipeline stage whose entire state is stored in JSON-serializable parameters."""

    DEFAULTS: ClassVar[dict[str, Any]] = {}

    def __init__(self, **params: Any) -> None:
        super().__init__()
        self._setDefault(**self.DEFAULTS)
        self.setParams(**params)

    def setParams(self, **params: Any) -> Self:
        """Set parameters by name, as on MLlib's built-in stages."""
        return self._set(**params)
