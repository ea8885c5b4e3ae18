"""Where jobs put their work folders."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from newsloom.session import shared_dir


def _session(master: str):
    """A stand-in for a session that names no checkpoint folder."""
    settings = {"spark.sql.warehouse.dir": "/warehouse"}
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None)
    return SimpleNamespace(conf=SimpleNamespace(get=lambda key, default=None: settings.get(key, default)),
                           sparkContext=context)


def test_only_a_local_session_may_do_without_a_checkpoint_folder():
    assert shared_dir(_session("local[8]")) == "/warehouse/_newsloom"
    for master in ("yarn", "spark://host:7077", "local-cluster[2,1,1024]"):
        with pytest.raises(ValueError, match="spark.checkpoint.dir"):
            shared_dir(_session(master))
