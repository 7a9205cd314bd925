"""Sources and sinks: typed catalogue scans, the crawl log, JSON documents."""
