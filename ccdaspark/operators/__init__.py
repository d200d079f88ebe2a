"""DataFrame-to-DataFrame operators over parsed clinical documents."""
