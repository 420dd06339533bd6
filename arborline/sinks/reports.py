"""Log a job's summary metrics and store them alongside its output."""

import json
import logging

from arborline.sinks.versions import STAGING_DIR
from arborline.storage import AtomicFileWriter, Location, PathLike

log = logging.getLogger(__name__)

REPORT_FILENAME = "report.json"

MetricValue = int | float | None


def write_report(output: PathLike, **metrics: MetricValue) -> None:
    output = Location.of(output)
    AtomicFileWriter(output, output / STAGING_DIR).put(
        REPORT_FILENAME, json.dumps(metrics, indent=2).encode()
    )
    log.info("%s: %s", output, metrics)


def read_report(output: PathLike) -> dict[str, MetricValue]:
    return json.loads(b"".join((Location.of(output) / REPORT_FILENAME).blocks()))
