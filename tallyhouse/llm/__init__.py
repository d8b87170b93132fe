"""Text-corpus operators: quality, de-duplication, token, archive and search jobs."""
