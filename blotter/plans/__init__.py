"""End-to-end batch jobs: landing, publishing, full refresh and mart builds."""
