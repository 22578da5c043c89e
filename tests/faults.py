"""Fault injection helpers that simulate interrupted jobs and corrupt files."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest

from rentfold.sources import files


def read_data_files(folder: str | Path) -> dict[str, bytes]:
    """Return the contents of each non-hidden Parquet file in the folder, keyed by relative path."""
    relative_paths = (
        path.relative_to(folder) for path in Path(folder).rglob("*.parquet")
    )
    visible_paths = (
        path
        for path in relative_paths
        if not any(part.startswith(("_", ".")) for part in path.parts)
    )
    return {str(path): Path(folder, path).read_bytes() for path in visible_paths}


@contextmanager
def unreadable(folder: str | Path, names: Iterable[str]) -> Iterator[None]:
    """Temporarily corrupt the given files to verify that the enclosed block does not read them."""
    original_contents = {
        Path(folder, name): Path(folder, name).read_bytes() for name in names
    }
    assert original_contents
    for path, content in original_contents.items():
        path.write_bytes(b"x" * len(content))
    yield
    for path, content in original_contents.items():
        path.write_bytes(content)


@contextmanager
def stop_in_swap(after_moves: int) -> Iterator[None]:
    """Fail a file swap after `after_moves` moves. The enclosed block must trigger a swap."""
    original_move_all = files.move_all

    def failing_move_all(spark, folder, moves):
        if len(moves) == 1:
            return original_move_all(spark, folder, moves)
        original_move_all(spark, folder, moves[:-1][:after_moves])
        raise OSError("made-up stop")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="made-up stop"
    ):
        patch.setattr(files, "move_all", failing_move_all)
        yield
