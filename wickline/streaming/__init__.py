"""Structured Streaming jobs: landed files arrive in a folder and are folded
incrementally, with checkpoints, so a restart resumes where it stopped and a
replayed micro-batch rewrites its own output instead of adding to it."""
