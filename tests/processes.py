"""Run large test selections in parallel worker processes, each with its own Spark session.

Test jobs are tiny, so a single session spends most of its time planning and leaves the cores idle. Each worker collects
the same tests, runs the modules it claims first, and sends its reports to the coordinator. Set ``TEST_PROCESSES=1`` to
disable parallel execution.
"""

import itertools
import json
import os
import queue
import subprocess
import sys
import tempfile
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

MIN_MODULES = 8
# Set in worker processes. Holds the lock file directory and the file descriptor to write reports to.
WORKER_ENV_VAR = "TEST_HELPER"


def _claim_tests(session: pytest.Session, lock_dir: str) -> Iterator[pytest.Item]:
    for module_index, (_, tests) in enumerate(
        itertools.groupby(session.items, key=lambda test: test.path)
    ):
        try:
            Path(lock_dir, str(module_index)).touch(exist_ok=False)
        except FileExistsError:
            continue
        yield from tests


def _run_worker(session: pytest.Session, lock_dir: str, report_fd: int) -> None:
    class ReportForwarder:
        def pytest_runtest_logreport(self, report: pytest.TestReport) -> None:
            payload = hook.pytest_report_to_serializable(
                config=session.config, report=report
            )
            print(json.dumps(payload, default=str), file=pipe, flush=True)

    hook = session.config.hook
    with open(report_fd, "w") as pipe:
        session.config.pluginmanager.register(ReportForwarder())
        for test, next_test in itertools.pairwise(
            itertools.chain(_claim_tests(session, lock_dir), [None])
        ):
            hook.pytest_runtest_protocol(item=test, nextitem=next_test)


def _run_coordinator(session: pytest.Session, n_processes: int) -> None:
    config = session.config
    report_queue = queue.SimpleQueue()

    def spawn_worker(worker_id: int) -> None:
        read_fd, write_fd = os.pipe()
        command = [
            sys.executable,
            "-m",
            "pytest",
            *config.invocation_params.args,
            f"--basetemp={lock_dir}/own-{worker_id}",
        ]
        popen_kwargs = {
            "cwd": config.invocation_params.dir,
            "env": os.environ | {WORKER_ENV_VAR: json.dumps([lock_dir, write_fd])},
        }
        try:
            with subprocess.Popen(
                command, stdout=subprocess.DEVNULL, pass_fds=[write_fd], **popen_kwargs
            ):
                os.close(write_fd)
                with open(read_fd) as pipe:
                    for line in pipe:
                        report_queue.put(line)
        finally:
            report_queue.put(None)

    n_finished = 0
    with tempfile.TemporaryDirectory(
        ignore_cleanup_errors=True
    ) as lock_dir, ThreadPoolExecutor(n_processes) as pool:
        for _ in [
            pool.submit(spawn_worker, worker_id) for worker_id in range(n_processes)
        ]:
            for line in iter(report_queue.get, None):
                report = config.hook.pytest_report_from_serializable(
                    config=config, data=json.loads(line)
                )
                # A skipped test's location and reason deserialize from JSON as a list, but pytest's reporters expect a tuple.
                if isinstance(report.longrepr, list):
                    report.longrepr = tuple(report.longrepr)
                config.hook.pytest_runtest_logreport(report=report)
                n_finished += report.when == "teardown"
                if session.shouldfail:
                    list(_claim_tests(session, lock_dir))
    if n_finished < len(session.items):
        session.shouldfail = (
            session.shouldfail
            or f"only {n_finished} of {len(session.items)} tests were run"
        )
        raise session.Failed(session.shouldfail)


def run_tests(session: pytest.Session) -> bool | None:
    """Run the tests in parallel and return True, or return None to fall back to pytest's default run loop."""
    if WORKER_ENV_VAR in os.environ:
        _run_worker(session, *json.loads(os.environ[WORKER_ENV_VAR]))
        return True
    n_processes = int(
        os.environ.get("TEST_PROCESSES", min(3, (os.cpu_count() or 1) // 2))
    )
    has_enough_modules = len({test.path for test in session.items}) >= MIN_MODULES
    if (
        n_processes < 2
        or not has_enough_modules
        or session.testsfailed
        or session.config.option.collectonly
    ):
        return None
    _run_coordinator(session, n_processes)
    return True
