"""Clean, reconcile and load film data from scraped infoboxes, a catalog and a rating log."""
