"""Live jobs on Structured Streaming: daily sales and stock alerts."""
