"""Job directory and trigger interval configuration."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import SparkSession

from placefeed.storage import new_folder


@dataclass(frozen=True)
class Job:
    """A job's checkpoint and output location. Restarting with the same `folder` resumes the job.

    Without a trigger `interval`, a stream processes all available input and terminates. With one,
    such as `"30 seconds"`, it polls for new input at that interval until stopped.
    """

    folder: str
    interval: str | None = None

    @classmethod
    def new(cls, spark: SparkSession) -> Job:
        """Create a job with no prior state in a new directory on shared storage."""
        return cls(new_folder(spark, "job"))

    def path(self, name: str) -> str:
        """Return the path of the named job output."""
        return f"{self.folder.rstrip('/')}/{name}"

    def stage(self, name: str) -> Job:
        """Return a sub-job with its own checkpoint."""
        return replace(self, folder=self.path(name))
