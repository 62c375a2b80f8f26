"""Atomic commits of multiple file moves, using a write-ahead manifest.

The moves are first recorded in a small manifest file, at which point they count as committed. If the job fails
partway through, the next process to open the folder finds the manifest and applies the remaining moves.
"""

import json
import threading
from dataclasses import asdict, dataclass, field

from pyspark.sql import SparkSession

from tripmart.sources import files

PENDING_COMMIT_FILE = "_switch.json"

_COMMIT_LOCK = threading.RLock()


@dataclass
class FileCommit:
    """File operations to commit together, with paths relative to a root folder.

    ``departures`` moves old data out and ``arrivals`` then moves new data in, both as (source, target) pairs.
    ``texts`` maps file paths to the content to write.
    """

    departures: list[tuple[str, str]] = field(default_factory=list)
    arrivals: list[tuple[str, str]] = field(default_factory=list)
    texts: dict[str, str] = field(default_factory=dict)

    def throw(self, spark: SparkSession, root: str, commit_folder: str) -> None:
        """Apply the commit and archive its manifest in ``commit_folder``."""
        manifest_json = json.dumps({**asdict(self), "own_folder": commit_folder})
        with _COMMIT_LOCK:
            while True:
                try:
                    files.create_text_file(
                        spark, f"{root}/{PENDING_COMMIT_FILE}", manifest_json
                    )
                    break
                except FileExistsError:
                    complete_pending_commit(spark, root)
            complete_pending_commit(spark, root)


def complete_pending_commit(spark: SparkSession, root: str) -> None:
    """Complete the pending commit under ``root``, if any, skipping moves that were already applied."""
    with _COMMIT_LOCK:
        if not files.exists(spark, f"{root}/{PENDING_COMMIT_FILE}"):
            return
        manifest = json.loads(files.read_text(spark, f"{root}/{PENDING_COMMIT_FILE}"))
        for source, target in manifest["departures"]:
            files.move_once(
                spark, f"{root}/{source}", f"{root}/{target}", source_is_reused=True
            )
        for source, target in manifest["arrivals"]:
            files.move_once(spark, f"{root}/{source}", f"{root}/{target}")
        for name, text in manifest["texts"].items():
            files.write_text(spark, f"{root}/{name}", text)
        files.move_once(
            spark,
            f"{root}/{PENDING_COMMIT_FILE}",
            f"{root}/{manifest['own_folder']}/{PENDING_COMMIT_FILE}",
        )
