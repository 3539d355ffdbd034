"""Simulate a crash by rolling a streaming checkpoint back to just before its last commit."""

from pathlib import Path


def delete_last_commit(checkpoint_dir):
    """Force the next run to replay the last batch, as if the query crashed between writing and committing it."""
    commits_dir = Path(checkpoint_dir) / "commits"
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)
