"""DataFrame -> DataFrame building blocks of the refill analytics jobs."""
