"""Core jobs: load source files, build and validate the models, or run both in sequence."""
