"""Where scratch data goes."""

from types import SimpleNamespace

import pytest

from riskloom.errors import RiskloomError
from riskloom.sources.workspace import CHECKPOINT_DIR_KEY, resolve_checkpoint_dir


def _mock_cluster_session(settings):
    """A stand-in for a session on a cluster, which notes the checkpoint folders it is given."""
    given = []
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=given.append
    )
    return SimpleNamespace(sparkContext=context, conf=settings), given


def test_a_cluster_uses_the_folder_that_it_names():
    session, given = _mock_cluster_session({CHECKPOINT_DIR_KEY: "hdfs:///scratch/"})
    assert resolve_checkpoint_dir(session) == "hdfs:///scratch"
    assert given == ["hdfs:///scratch"]


def test_a_cluster_never_falls_back_on_a_local_folder():
    session, _ = _mock_cluster_session({})
    with pytest.raises(RiskloomError, match=CHECKPOINT_DIR_KEY):
        resolve_checkpoint_dir(session)
