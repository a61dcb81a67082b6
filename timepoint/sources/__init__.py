"""Readers and writers for feed snapshots, timetables, stored tables, exports and scratch space."""
