"""Model persistence, so that a later run can resume training or score with saved models."""

import logging
from typing import Literal, get_args

from tabloom.features.base import DataclassModel
from tabloom.sources.outputs import OutputFolder
from tabloom.sources.storage import exists, read_bytes, write_bytes

Mode = Literal["train", "resume", "load"]

log = logging.getLogger(__name__)


class ModelStore:
    """Save and load models in a job's ``models`` folder.

    Mode ``train`` always fits, ``resume`` fits only models that are not saved yet, and ``load`` never fits. A model
    counts as saved once its recipe file, written last as a completion marker, matches the requested features, settings
    and fold. The recipe does not track the data: use ``train`` or another folder when the input has changed.
    """

    def __init__(self, output: OutputFolder, mode: Mode = "resume"):
        if mode not in get_args(Mode):
            raise ValueError(f"The mode must be one of {get_args(Mode)}, not {mode!r}")
        self.output = output
        self.mode = mode

    def _marker(self, name: str) -> str:
        return self.output.path(f"models/{name}/recipe.txt")

    def must_fit(self, name: str, recipe: str) -> bool:
        """Return whether the model needs fitting. In ``load`` mode, raise ``FileNotFoundError`` if it is not saved."""
        spark = self.output.spark
        marker_path = self._marker(name)
        is_saved = (
            self.mode != "train"
            and exists(spark, marker_path)
            and read_bytes(spark, marker_path) == recipe.encode()
        )
        if self.mode == "load" and not is_saved:
            raise FileNotFoundError(
                f"{self.output.path(f'models/{name}')} holds no finished model for {recipe}"
            )
        return not is_saved

    def save(self, name: str, recipe: str, model: DataclassModel) -> DataclassModel:
        """Save a model and return the copy reloaded from storage."""
        log.info("Saving %s in %s", name, self.output.root)
        saved_model = self.output.model(f"models/{name}", model)
        write_bytes(self.output.spark, self._marker(name), recipe.encode())
        return saved_model

    def load(self, name: str) -> DataclassModel:
        """Load a saved model by name."""
        log.info("Loading %s from %s", name, self.output.root)
        return DataclassModel.load(self.output.path(f"models/{name}"))
