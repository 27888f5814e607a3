"""A narrow, hash-bucketed index for IDs that do not encode the partition of their rows."""

import math
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickmart.sources.loads import FactTable


@dataclass(frozen=True, eq=False)
class IdIndex(FactTable):
    """An index partitioned by ``bucket`` (e.g. ``3_of_8``), derived from the hash of ``lookup_by``.

    A lookup reads only the buckets of its IDs, and a write compacts any bucket that exceeds
    ``folders_per_bucket``. A batch therefore opens at most that many files per ID, regardless of
    the number of earlier loads. ``resize`` adds buckets as the index grows to keep compaction cheap.
    """

    rows_per_bucket: int = 200_000
    least_buckets: int = 8
    folders_per_bucket: int = 3

    def append(self, df: DataFrame) -> DataFrame:
        """Append rows. The first batch determines the bucket count, so it is evaluated twice."""
        if not (self.derived or self.exists()):
            return self._sized_for(df.count()).append(df)
        with self.loads.running():
            written_df = super().append(df)
            buckets_to_compact = [
                b
                for b, n in self.folder_counts().items()
                if n > self.folders_per_bucket
            ]
            self.compact(buckets_to_compact)
        return written_df

    def bucket_count(self) -> int:
        folders = self.folders()
        return (
            int(folders[0].part.rpartition("_")[2]) if folders else self.least_buckets
        )

    def resize(self) -> None:
        """Rebucket all IDs if the row count requires more buckets."""
        row_count = self.read().count()
        if self._buckets_for(row_count) > self.bucket_count():
            self._sized_for(row_count).replace(self.read())

    def _buckets_for(self, row_count: int) -> int:
        """Return a power-of-two bucket count, so the index is rebucketed only when it doubles."""
        required_buckets = max(row_count / self.rows_per_bucket, self.least_buckets)
        return 2 ** math.ceil(math.log2(required_buckets))

    def _sized_for(self, row_count: int) -> "IdIndex":
        return replace(self, derived=self._bucket_of(self._buckets_for(row_count)))

    def _derived(self) -> dict[str, Column]:
        return super()._derived() or self._bucket_of(self.bucket_count())

    def _bucket_of(self, num_buckets: int) -> dict[str, Column]:
        bucket_id = F.pmod(F.xxhash64(self.lookup_by), num_buckets)
        return {
            "bucket": F.concat(bucket_id.cast("string"), F.lit(f"_of_{num_buckets}"))
        }
