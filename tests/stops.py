"""Fault injection that fails a job after its output files are written but before they are committed."""

from contextlib import contextmanager

from liftcast.sources.versions import VersionStore


class StagedStop(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def stopping_before(monkeypatch, kind):
    original_create = VersionStore.create

    def create_with_failure(store, write, *args, **kwargs):
        def write_and_fail(path):
            write(path)
            raise StagedStop(kind)

        return original_create(
            store, write_and_fail if store.kind == kind else write, *args, **kwargs
        )

    with monkeypatch.context() as patch:
        patch.setattr(VersionStore, "create", create_with_failure)
        yield
