import os
from pathlib import Path

import pytest


class Folders:
    """Landing directories for the text files of the training and monitored feeds."""

    def __init__(self, root: Path) -> None:
        self.root = root
        self.train = str(root / "train")
        self.monitor = str(root / "monitor")
        self._n_files = 0
        os.mkdir(self.train)
        os.mkdir(self.monitor)

    def land(
        self, feed: str, vectors, second: int | None = None, name: str | None = None
    ) -> None:
        """Atomically add a file to a feed. Vectors may be raw text lines; ``second`` sets the modification time."""
        self._n_files += 1
        lines = (
            vector if isinstance(vector, str) else " ".join(map(str, vector))
            for vector in vectors
        )
        file = self.root / (name or f"{self._n_files}.txt")
        file.write_text("".join(f"{line}\n" for line in lines))
        if second is not None:
            os.utime(file, (second, second))
        file.rename(self.root / feed / file.name)


@pytest.fixture
def folders(tmp_path) -> Folders:
    return Folders(tmp_path)
