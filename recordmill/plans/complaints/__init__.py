"""Police complaints: cleaning, profiling, code tables and publishing."""

__all__ = []
