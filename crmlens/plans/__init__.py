"""Runnable plans: each function takes a session and the folder of raw tables,
loads what it needs and returns the result DataFrame of one query or job."""
