"""Query plans: compositions of operators over the landed feeds, one function per result."""
