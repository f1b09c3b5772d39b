"""Multi-step jobs: scheduled builds, incremental loads and database import and export."""
