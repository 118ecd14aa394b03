"""Default templates for license scanning."""

_BSD_TERMS = (
    "Redistribution and use in source and binary forms, with or without modification, are"
    " permitted provided that the following conditions are met: Redistributions of source code"
    " must retain the above copyright notice, this list of conditions and the following"
    " disclaimer. Redistributions in binary form must reproduce the above copyright notice, this"
    " list of conditions and the following disclaimer in the documentation and/or other materials"
    " provided with the distribution."
)
_BSD_ENDORSEMENT = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to"
    " endorse or promote products derived from this software without specific prior written"
    " permission."
)
_BSD_DISCLAIMER = (
    'This software is provided by the copyright holders and contributors "as is" and any express'
    " or implied warranties, including, but not limited to, the implied warranties of"
    " merchantability and fitness for a particular purpose are disclaimed. In no event shall the"
    " copyright holder or contributors be liable for any direct, indirect, incidental, special,"
    " exemplary, or consequential damages (including, but not limited to, procurement of"
    " substitute goods or services; loss of use, data, or profits; or business interruption)"
    " however caused and on any theory of liability, whether in contract, strict liability, or"
    " tort (including negligence or otherwise) arising in any way out of the use of this software,"
    " even if advised of the possibility of such damage."
)
_ISC = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
    " without fee is hereby granted, provided that the above copyright notice and this permission"
    ' notice appear in all copies. The software is provided "as is" and the author disclaims all'
    " warranties with regard to this software including all implied warranties of merchantability"
    " and fitness. In no event shall the author be liable for any special, direct, indirect, or"
    " consequential damages or any damages whatsoever resulting from loss of use, data or profits,"
    " whether in an action of contract, negligence or other tortious action, arising out of or in"
    " connection with the use or performance of this software."
)
_MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
    ' software and associated documentation files (the "Software"), to deal in the Software'
    " without restriction, including without limitation the rights to use, copy, modify, merge,"
    " publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons"
    " to whom the Software is furnished to do so, subject to the following conditions: The above"
    " copyright notice and this permission notice shall be included in all copies or substantial"
    ' portions of the Software. The software is provided "as is", without warranty of any kind,'
    " express or implied, including but not limited to the warranties of merchantability, fitness"
    " for a particular purpose and noninfringement. In no event shall the authors or copyright"
    " holders be liable for any claim, damages or other liability, whether in an action of"
    " contract, tort or otherwise, arising from, out of or in connection with the software or the"
    " use or other dealings in the software."
)
_UNLICENSE = (
    "This is free and unencumbered software released into the public domain. Anyone is free to"
    " copy, modify, publish, use, compile, sell, or distribute this software, either in source"
    " code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any"
    " means. In jurisdictions that recognize copyright laws, the author or authors of this"
    " software dedicate any and all copyright interest in the software to the public domain. We"
    " make this dedication for the benefit of the public at large and to the detriment of our"
    " heirs and successors. We intend this dedication to be an overt act of relinquishment in"
    " perpetuity of all present and future rights to this software under copyright law. The"
    ' software is provided "as is", without warranty of any kind, express or implied, including'
    " but not limited to the warranties of merchantability, fitness for a particular purpose and"
    " noninfringement. In no event shall the authors be liable for any claim, damages or other"
    " liability, whether in an action of contract, tort or otherwise, arising from, out of or in"
    " connection with the software or the use or other dealings in the software."
)


def _gnu_header(name: str, version: int) -> str:
    return (
        "This program is free software: you can redistribute it and/or modify it under the terms"
        f" of the GNU {name} Public License as published by the Free Software Foundation, either"
        f" version {version} of the License, or (at your option) any later version"
    )


# Maps each SPDX identifier to its standard notices and headers, plus the full text if it is short.
STANDARD_NOTICES = {
    "AGPL-3.0": (
        "Licensed under the GNU Affero General Public License, version 3",
        _gnu_header("Affero General", 3),
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
        " except in compliance with the License. You may obtain a copy of the License at",
    ),
    "BSD-2-Clause": (
        "Licensed under the BSD 2-Clause License",
        f"{_BSD_TERMS} {_BSD_DISCLAIMER}",
    ),
    "BSD-3-Clause": (
        "Licensed under the BSD 3-Clause License",
        f"{_BSD_TERMS} {_BSD_ENDORSEMENT} {_BSD_DISCLAIMER}",
    ),
    "CC-BY-4.0": (
        "Licensed under CC BY 4.0",
        "Licensed under a Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-NC-4.0": (
        "Licensed under CC BY-NC 4.0",
        "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-ND-4.0": (
        "Licensed under CC BY-ND 4.0",
        "Licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "CC-BY-SA-4.0": (
        "Licensed under CC BY-SA 4.0",
        "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC0-1.0": ("CC0 1.0 Universal Public Domain Dedication",),
    "GPL-2.0": (
        "Licensed under the GNU General Public License, version 2",
        _gnu_header("General", 2),
    ),
    "GPL-3.0": (
        "Licensed under the GNU General Public License, version 3",
        _gnu_header("General", 3),
    ),
    "ISC": (_ISC,),
    "LGPL-3.0": (
        "Licensed under the GNU Lesser General Public License, version 3",
        _gnu_header("Lesser General", 3),
    ),
    "LicenseRef-All-Rights-Reserved": ("All rights reserved",),
    "MIT": ("Licensed under the MIT License", "Released under the MIT License", _MIT),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain",
        _UNLICENSE,
    ),
}
