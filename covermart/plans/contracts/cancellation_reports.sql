-- What each feed row says about a number.
SELECT cpz, feed, dt_canceled FROM dated_cancellations
