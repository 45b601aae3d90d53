"""Replace a folder, or some of its subfolders, with data written once to a staging location.

New files are staged in ``_pending`` next to the target and then renamed into place. A failed write
leaves the target untouched, and an interrupted swap is completed by the next one or by ``recover``.
Replaced data is archived under ``_replaced``. The library never deletes it; apply your own retention policy.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection
from datetime import datetime, timezone

from stationflow.storage import Location, ManagedFolder

_NEW, _OLD, _READY = "new", "old", "READY"
_WHOLE_FOLDER = ""


class FolderSwap:
    """Manages staged overwrites of ``target``. Concurrent writers are not supported."""

    def __init__(self, target: Location):
        self._target = target
        self._pending = target.parent / f"_pending/{target.name}"

    def replace(
        self,
        write_fn: Callable[[Location], None],
        subfolders: Collection[str] | None = None,
    ) -> None:
        """Call ``write_fn`` to populate a staging folder, then replace the target with it.

        If ``subfolders`` is given, only those and the subfolders that were written are replaced.
        """
        self.recover()
        staging_dir = ManagedFolder(
            self._pending, f"{datetime.now(timezone.utc):%Y%m%dT%H%M%SZ}"
        )
        try:
            write_fn(staging_dir / _NEW)
            staged_names = (
                [_WHOLE_FOLDER]
                if subfolders is None
                else (staging_dir / _NEW).visible_names()
            )
            (staging_dir / "plan").write_text(
                json.dumps(
                    [staged_names, sorted({*(subfolders or ())} - {*staged_names})]
                )
            )
        except Exception:
            staging_dir.remove()
            raise
        (staging_dir / "plan").move_to(staging_dir / _READY)
        self._publish(staging_dir)
        if (staging_dir / _OLD).exists():
            self._shelve(staging_dir)
        else:
            staging_dir.remove()

    def unfinished(self) -> list[Location]:
        """Return the staging folders whose data is fully written but may not be fully published."""
        staging_dirs = (self._pending / name for name in self._pending.names())
        return [
            staging_dir
            for staging_dir in staging_dirs
            if (staging_dir / _READY).exists()
        ]

    def recover(self) -> None:
        """Complete any interrupted swaps."""
        for staging_dir in self.unfinished():
            self._publish(staging_dir)
            self._shelve(staging_dir)

    def _publish(self, staging_dir: Location) -> None:
        """Rename the remaining staged data into place. Idempotent, so it is safe to retry after any interruption."""
        staged_names, removed_names = json.loads((staging_dir / _READY).read_text())
        for name in [*removed_names, *staged_names]:
            source = staging_dir / f"{_NEW}/{name}"
            destination = self._target / name
            is_pending = source.exists()
            if (is_pending or name in removed_names) and destination.exists():
                destination.move_to(staging_dir / f"{_OLD}/{name}")
            if is_pending:
                source.move_to(destination)
        self._target.spark.catalog.refreshByPath(self._target.path)

    def _shelve(self, staging_dir: Location) -> None:
        staging_dir.move_to(
            self._target.parent / f"_replaced/{self._target.name}/{staging_dir.name}"
        )
