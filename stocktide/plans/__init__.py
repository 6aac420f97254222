"""The jobs that move data through the lake: staging, bronze, silver and gold."""
