"""Runnable applications.  Each job takes input, output and checkpoint
locations and can be started with ``python -m logtide.jobs <job> ...``."""
