"""Structured Streaming jobs that update tables incrementally as files arrive.

The tables accept arbitrarily late data, so no watermark is used. Each ``stream_*`` function
processes all available files and returns the table; call it again with the same ``warehouse_dir``
to resume from the checkpoint. To run continuously, instantiate the job and call ``start`` instead.
"""

from rollcall.streaming import accounts, desktop, pings

STREAMS = {
    job.name: job
    for job in (
        pings.DistinctDocuments,
        pings.ClientDays,
        pings.ClonedIdAlerts,
        accounts.UserDays,
        accounts.MonthlyUsers,
        accounts.HourlyCounts,
        accounts.Sessions,
        desktop.UsersByChannel,
        desktop.LandingIngest,
    )
}
