"""Safe overwrites of output folders, with backup and rollback.

New output is written to a sibling staging folder and renamed into place once complete. The previous output is not
deleted: it is archived in the hidden sibling `.<name>.replaced` and can be restored until the storage expires it.
The swap takes two renames, which object stores without real directories implement as copies.
"""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext

from pyspark.sql import SparkSession

from gridflow.sources import files


class OutputFolder:
    """An output folder that is overwritten as a whole. Supports one writer at a time.

    Every non-hidden name in the folder must start with one of `prefixes`. Anything else is not previous output of
    the same job, so the overwrite is rejected.
    """

    def __init__(self, spark: SparkSession, folder: str, *prefixes: str):
        self._spark, self._prefixes = spark, prefixes
        self._folder = files.qualify_path(spark, folder)
        self._parent, _, name = self._folder.rpartition("/")
        self._hidden = f".{name}"
        self._leaving = f"{self._parent}/{self._hidden}.leaving"
        self._replaced = f"{self._parent}/{self._hidden}.replaced"

    @contextmanager
    def draft(self) -> Iterator[str]:
        """Yield a staging path for writing and validating output. It replaces the folder if the block succeeds."""
        self.settle()
        files.validate_safe_to_overwrite(self._spark, self._folder, self._prefixes)
        with files.TemporaryFolder(
            self._spark, self._parent, f"{self._hidden}.draft"
        ) as staging_dir:
            yield f"{staging_dir}/output"
            self._switch_to(f"{staging_dir}/output")

    def writing(self) -> AbstractContextManager[str]:
        """Like `draft`, but for a single Spark job.

        Skips staging if the folder is missing or empty, because the job's own commit protocol is then sufficient.
        """
        self.settle()
        return (
            nullcontext(self._folder)
            if files.is_missing_or_empty(self._spark, self._folder)
            else self.draft()
        )

    def earlier(self) -> list[str]:
        """Return the backup paths of previous outputs, oldest first."""
        return [f"{self._replaced}/{number}" for number in self._numbers()]

    def restore(self) -> None:
        """Swap the current output with the latest backup, or roll back an interrupted swap."""
        if files.exists(self._spark, self._leaving) and not files.exists(
            self._spark, self._folder
        ):
            return self.settle()
        self.settle()
        if not (backups := self.earlier()):
            raise FileNotFoundError(f"{self._folder} has replaced no earlier output")
        self._switch_to(backups[-1])

    def settle(self) -> None:
        """Resolve a pending swap: archive the previous output if the new one is in place, otherwise roll back."""
        if not files.exists(self._spark, self._leaving):
            return
        if files.exists(self._spark, self._folder):
            files.make_folder(self._spark, self._replaced)
            files.move(
                self._spark,
                self._leaving,
                f"{self._replaced}/{max(self._numbers(), default=0) + 1}",
            )
        else:
            files.move(self._spark, self._leaving, self._folder)

    def _numbers(self) -> list[int]:
        return sorted(
            int(name)
            for name in files.list_visible_names(self._spark, self._replaced)
            if name.isdecimal()
        )

    def _switch_to(self, source_path: str) -> None:
        try:
            if files.exists(self._spark, self._folder):
                files.move(self._spark, self._folder, self._leaving)
            files.move(self._spark, source_path, self._folder)
        finally:
            self.settle()
