"""File selection and cleanup settings for streaming file sources."""

from dataclasses import dataclass
from datetime import timedelta

# Spark has no unlimited `maxFileAge`, and by default skips files over a week older than the newest one it has seen.
_UNLIMITED_FILE_AGE = timedelta(days=365 * 100_000)


@dataclass(frozen=True)
class FilePolicy:
    """Settings for a streaming file source. By default, each file is read once regardless of age and left in place.

    Moving or copying a file can preserve its modification time, so late-arriving files often have old timestamps.
    Accepting them requires the stream to track every file path it has seen. With `max_age`, files modified more than
    that long before the newest file seen are skipped and no longer tracked.

    With `archive`, Spark moves a completed micro-batch's files into that folder, under their full path, when the next
    batch starts. This keeps file listings small. No other query may read the same files.
    """

    max_age: timedelta | None = None
    archive: str | None = None
    files_per_batch: int | None = None

    def __post_init__(self):
        if self.max_age is not None and self.max_age <= timedelta(0):
            raise ValueError("max_age must be positive")
        if self.files_per_batch is not None and self.files_per_batch < 1:
            raise ValueError("A batch must take at least one file")

    def options(self) -> dict[str, object]:
        """Return the policy as streaming file source options."""
        options = {
            "maxFileAge": f"{(self.max_age or _UNLIMITED_FILE_AGE) // timedelta(milliseconds=1)}ms"
        }
        if self.archive:
            options |= {"cleanSource": "archive", "sourceArchiveDir": self.archive}
        if self.files_per_batch:
            options["maxFilesPerTrigger"] = self.files_per_batch
        return options
