"""Query plans: the warehouse context and one function per query or job."""
