"""Runtime utilities for all jobs: session settings, shared directories, retries and threading."""
