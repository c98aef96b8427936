"""Factory for the built-in converters."""

from gridfence.converters.base import Converter, local_converter
from gridfence.converters.journal import ServiceJournal
from gridfence.converters.recorded import RecordedService
from gridfence.converters.service import RetryPolicy, ServiceClient, ServiceConverter
from gridfence.models.surface import PolynomialSurface
from gridfence.sources.warehouse import Warehouse

CONVERTER_NAMES = ("local", "service", "replay", "learned")


def create_converter(
    name: str,
    warehouse: Warehouse,
    client: ServiceClient | None = None,
    policy: RetryPolicy = RetryPolicy(),
    previous_runs: int = 0,
    journal: ServiceJournal | None = None,
) -> Converter:
    """Create the named converter, or raise `ValueError` if it is unknown or unavailable.

    'local' reprojects in Spark, 'service' calls `client`, 'replay' uses the warehouse's recorded
    replies, and 'learned' uses its latest saved model. A replay resumes after the replies consumed
    by `previous_runs`. Both 'service' and 'replay' log to `journal`, if given.
    """
    match name:
        case "local":
            return local_converter
        case "service" if client is None:
            raise ValueError("the service converter needs a service to ask")
        case "service":
            return ServiceConverter(client, policy, journal=journal)
        case "replay":
            replay_client = RecordedService(
                warehouse.read("lookup_replies"), journal is not None
            )
            return ServiceConverter(
                replay_client, policy, previous_runs * policy.max_attempts, journal
            )
        case "learned":
            return PolynomialSurface.load(warehouse)
    raise ValueError(
        f"there is no converter {name!r}; choose from {', '.join(CONVERTER_NAMES)}"
    )
