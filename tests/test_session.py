"""The shared work folder: taken from the session, created only where it is unset."""

from __future__ import annotations

import os

import pytest

from visitlens.session import CHECKPOINT_KEY, LOCAL_WORK_KEY, work_dir


class _Conf:
    def __init__(self, values):
        self.values = dict(values)

    def get(self, key, default=None):
        return self.values.get(key, default)

    def set(self, key, value):
        if key == CHECKPOINT_KEY:  # as on a running Spark session: a core setting
            raise RuntimeError("cannot modify")
        self.values[key] = value


class _Context:
    master = "local[2]"

    def __init__(self, current=None):
        self.current = current

    def getCheckpointDir(self):
        return self.current

    def setCheckpointDir(self, path):
        self.current = path


class _Session:
    def __init__(self, values, current=None):
        self.conf = _Conf(values)
        self.sparkContext = _Context(current)


def test_named_folder_is_used_as_is():
    session = _Session({CHECKPOINT_KEY: "/shared/checkpoints"}, current="/shared/checkpoints/app")
    assert work_dir(session) == "/shared/checkpoints"
    assert LOCAL_WORK_KEY not in session.conf.values
    assert session.sparkContext.current == "/shared/checkpoints/app"


def test_unset_folder_is_created_once():
    session = _Session({})
    first = work_dir(session)
    assert os.path.isdir(first)
    assert session.conf.get(LOCAL_WORK_KEY) == first
    assert session.sparkContext.current == first
    assert work_dir(session) == first


def test_checkpoint_setting_is_never_written():
    session = _Session({})
    work_dir(session)
    with pytest.raises(RuntimeError):
        session.conf.set(CHECKPOINT_KEY, "/elsewhere")
    assert CHECKPOINT_KEY not in session.conf.values


def test_a_cluster_needs_a_shared_folder():
    session = _Session({})
    session.sparkContext.master = "yarn"
    with pytest.raises(ValueError):
        work_dir(session)
