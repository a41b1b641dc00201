"""Streaming jobs that process their input incrementally.

Each call processes all available data and then stops. Calling it again with the same ``out_dir`` resumes from the
checkpoint. Billing can't drop late-arriving rows, so there are no watermarks, and state that grows with the data is
stored in tables rather than on executors.
"""
