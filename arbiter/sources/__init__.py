"""Record scans, result sinks and result scans."""
