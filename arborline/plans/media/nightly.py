"""Cache the media service's pages and images between nightly releases."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from arborline.operators.keyed import union_all
from arborline.plans.media.images import MediaService
from arborline.plans.media.pages import MediaSettings
from arborline.sources.resource_store import ResourceStore
from arborline.storage import Location, PathLike


class MediaStore:
    """Cache of pages (keyed by ``eol_id``) and images (keyed by URL) in a folder that persists across releases."""

    def __init__(self, spark: SparkSession, folder: PathLike) -> None:
        self._pages, self._images = (
            ResourceStore(spark, Location.of(folder) / name)
            for name in ("pages", "images")
        )

    def refresh(
        self, pages: DataFrame, images: DataFrame, service: MediaService, run_id: str
    ) -> DataFrame:
        """Refresh the cache for each distinct ``eol_id`` in ``pages`` and ``image_url`` in ``images``.

        Returns the :meth:`ResourceStore.refresh` results with ``kind`` ('page' or 'image') and the key as a string
        column, ``resource``. Pages and images are refreshed sequentially to respect the service's concurrency limit.
        """
        results = {
            "page": self._pages.refresh(
                pages.selectExpr("eol_id AS key").distinct(), service.pages, run_id
            ),
            "image": self._images.refresh(
                images.selectExpr("image_url AS key").distinct(), service.images, run_id
            ),
        }
        tagged = [
            df.selectExpr(f"'{kind}' AS kind", "string(key) AS resource", "*")
            for kind, df in results.items()
        ]
        return union_all([df.drop("key") for df in tagged])

    def through(self, service: MediaService, run_id: str) -> MediaService:
        """Wrap ``service`` in a read-through cache that downloads only changes and uses the cached copy on failure."""
        pages = self._pages.through(service.pages, run_id)
        images = self._images.through(service.images, run_id)
        return replace(service, pages=pages, images=images)

    def offline(self, settings: MediaSettings = MediaSettings()) -> MediaService:
        """Return a service that reads only from the cache."""
        return MediaService(self._pages.answer, self._images.answer, settings)
